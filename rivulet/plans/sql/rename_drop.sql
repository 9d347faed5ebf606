SELECT timezone('UTC', "timestamp") AS depTimestamp, name, departmentId AS id FROM dept_stream

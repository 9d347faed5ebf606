SELECT d.departmentId, timezone('UTC', d."timestamp") AS depTimestamp, d.name, timezone('UTC', s."timestamp") AS empTimestamp,
       s."value", s.firstName, s.lastName
FROM dept_stream d JOIN staff_stream s ON d.departmentId = s.departmentId

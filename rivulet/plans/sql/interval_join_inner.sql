SELECT timezone('UTC', d."timestamp") AS depTimestamp, d.name, d.departmentId AS id, timezone('UTC', s."timestamp") AS empTimestamp,
       s."value", s.firstName, s.lastName, s.departmentId
FROM dept_stream d JOIN staff_stream s
  ON d.departmentId = s.departmentId
 AND s."timestamp" BETWEEN d."timestamp" - INTERVAL 1 MINUTE AND d."timestamp" + INTERVAL 1 MINUTE

-- Each shipment with all its jobs.
SELECT s.JS_PK, j.JH_PK FROM job_shipment s LEFT JOIN job_header j ON j.JH_ParentID = s.JS_PK

-- Every shipment.
SELECT JS_PK FROM job_shipment

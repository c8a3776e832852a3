-- Shipments not cancelled and CFS-registered, forward-registered or booked but not shipping.
SELECT JS_PK FROM job_shipment
WHERE JS_IsCancelled = FALSE
  AND (coalesce(JS_IsCFSRegistered, FALSE) OR coalesce(JS_IsForwardRegistered, FALSE)
       OR (coalesce(JS_IsBooking, FALSE) AND NOT coalesce(JS_IsShipping, FALSE)))

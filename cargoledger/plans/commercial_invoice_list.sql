-- Commercial invoice numbers per parent, joined by ', '.
SELECT XV_ParentID, string_agg(XV_Data, ', ' ORDER BY XV_Name COLLATE "C", XV_Data COLLATE "C") AS TransactionNum
FROM custom_add_on_value WHERE lower(XV_Name) LIKE 'shipper''s commercial invoice %'
GROUP BY XV_ParentID

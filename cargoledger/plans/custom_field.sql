-- Least Burden Code and Remarks value per parent.
SELECT XV_ParentID,
       min(CASE WHEN upper(rtrim(XV_Name)) = 'BURDEN CODE' THEN XV_Data END COLLATE "C") AS BurdenCode,
       min(CASE WHEN upper(rtrim(XV_Name)) = 'REMARKS' THEN XV_Data END COLLATE "C") AS Remarks
FROM custom_add_on_value WHERE upper(rtrim(XV_Name)) IN ('BURDEN CODE', 'REMARKS')
GROUP BY XV_ParentID

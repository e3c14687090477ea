-- uses: groups_report group_margin_recent
SELECT groups_report.* REPLACE (ifnull(recent.group_margin, 0) AS group_margin)
FROM groups_report
LEFT JOIN group_margin_recent AS recent USING (customer_id, group_id)

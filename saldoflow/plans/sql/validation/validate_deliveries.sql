SELECT d.delivery_id, if(b.rule_no IS NULL, 'accepted', 'rejected') AS status,
       b.rule_no AS failed_rule, coalesce(b.detail_count, 0) AS detail_count
FROM deliveries d
LEFT JOIN (SELECT * FROM list_broken_rules WHERE is_first) b USING (delivery_id)

-- uses: change_lines
SELECT seq, source_table, operate_type FROM valid_changes v
WHERE NOT EXISTS (SELECT 1 FROM route_rules r WHERE r.source_table = v.source_table AND r.operate_type = v.operate_type)

SELECT row_id, rule_id, version_no, column_name, rule_kind, raw_value
FROM price_list_cells JOIN audit_rules USING (column_name)
WHERE rule_kind = 'required' AND coalesce(stripped, '') = ''
   OR stripped <> '' AND (
          rule_kind = 'number' AND number IS NULL
       OR rule_kind = 'min' AND number < {finite:limit_value}
       OR rule_kind = 'max' AND number > {finite:limit_value}
       OR rule_kind = 'max_length' AND length(raw_value) > {finite:limit_value}
       OR rule_kind = 'one_of' AND NOT list_contains(allowed, raw_value))

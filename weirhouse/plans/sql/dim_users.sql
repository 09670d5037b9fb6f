SELECT {{dimension_columns}} FROM ({{flat_raw_users}})

{{flat_raw_users}}

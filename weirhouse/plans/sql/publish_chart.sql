SELECT 'daily' AS topic, 31 AS field_count,
    CAST(json_object(
        'Pos', pos, 'Pos+', pos_change, 'Artist and Title', artist_and_title, 'Days', days_listed,
        'Peak', peak, 'Pts', pts, 'Pts+', pts_change, 'TPts', total_pts, 'US', pos_us, 'UK', pos_uk,
        'AU', pos_au, 'AT', pos_at, 'BE', pos_be, 'CA', pos_ca, 'DK', pos_dk, 'FI', pos_fi,
        'FR', pos_fr, 'DE', pos_de, 'GR', pos_gr, 'IE', pos_ie, 'IT', pos_it, 'JP', pos_jp,
        'LU', pos_lu, 'MX', pos_mx, 'NL', pos_nl, 'NZ', pos_nz, 'NO', pos_no, 'PT', pos_pt,
        'ES', pos_es, 'SE', pos_se, 'CH', pos_ch
    ) AS VARCHAR) AS msg_json,
    * EXCLUDE (chart_name, chart_date)
FROM chart_rows

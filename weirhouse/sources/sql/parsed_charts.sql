-- Every chart message with its fields.
SELECT message_id, topic, msg_ts, msg_date, doc, key_text AS chart_key,
    if(json_type(doc, '/Pos') LIKE '%INT', TRY_CAST(doc ->> '/Pos' AS INT), NULL) AS pos,
    doc ->> '/Pos+' AS pos_change,
    doc ->> '/Artist and Title' AS artist_and_title,
    if(json_type(doc, '/Days') LIKE '%INT', TRY_CAST(doc ->> '/Days' AS INT), NULL) AS days_listed,
    if(json_type(doc, '/Peak') LIKE '%INT', TRY_CAST(doc ->> '/Peak' AS INT), NULL) AS peak,
    if(json_type(doc, '/Pts') LIKE '%INT', TRY_CAST(doc ->> '/Pts' AS INT), NULL) AS pts,
    if(json_type(doc, '/Pts+') LIKE '%INT', TRY_CAST(doc ->> '/Pts+' AS INT8), NULL) AS pts_change,
    if(json_type(doc, '/TPts') LIKE '%INT', TRY_CAST(doc ->> '/TPts' AS INT8), NULL) AS total_pts,
    if(json_type(doc, '/US') LIKE '%INT', TRY_CAST(doc ->> '/US' AS INT), NULL) AS pos_us,
    if(json_type(doc, '/UK') LIKE '%INT', TRY_CAST(doc ->> '/UK' AS INT), NULL) AS pos_uk,
    if(json_type(doc, '/AU') LIKE '%INT', TRY_CAST(doc ->> '/AU' AS INT), NULL) AS pos_au,
    if(json_type(doc, '/AT') LIKE '%INT', TRY_CAST(doc ->> '/AT' AS INT), NULL) AS pos_at,
    if(json_type(doc, '/BE') LIKE '%INT', TRY_CAST(doc ->> '/BE' AS INT), NULL) AS pos_be,
    if(json_type(doc, '/CA') LIKE '%INT', TRY_CAST(doc ->> '/CA' AS INT), NULL) AS pos_ca,
    if(json_type(doc, '/DK') LIKE '%INT', TRY_CAST(doc ->> '/DK' AS INT), NULL) AS pos_dk,
    if(json_type(doc, '/FI') LIKE '%INT', TRY_CAST(doc ->> '/FI' AS INT), NULL) AS pos_fi,
    if(json_type(doc, '/FR') LIKE '%INT', TRY_CAST(doc ->> '/FR' AS INT), NULL) AS pos_fr,
    if(json_type(doc, '/DE') LIKE '%INT', TRY_CAST(doc ->> '/DE' AS INT), NULL) AS pos_de,
    if(json_type(doc, '/GR') LIKE '%INT', TRY_CAST(doc ->> '/GR' AS INT), NULL) AS pos_gr,
    if(json_type(doc, '/IE') LIKE '%INT', TRY_CAST(doc ->> '/IE' AS INT), NULL) AS pos_ie,
    if(json_type(doc, '/IT') LIKE '%INT', TRY_CAST(doc ->> '/IT' AS INT), NULL) AS pos_it,
    if(json_type(doc, '/JP') LIKE '%INT', TRY_CAST(doc ->> '/JP' AS INT), NULL) AS pos_jp,
    if(json_type(doc, '/LU') LIKE '%INT', TRY_CAST(doc ->> '/LU' AS INT), NULL) AS pos_lu,
    if(json_type(doc, '/MX') LIKE '%INT', TRY_CAST(doc ->> '/MX' AS INT), NULL) AS pos_mx,
    if(json_type(doc, '/NL') LIKE '%INT', TRY_CAST(doc ->> '/NL' AS INT), NULL) AS pos_nl,
    if(json_type(doc, '/NZ') LIKE '%INT', TRY_CAST(doc ->> '/NZ' AS INT), NULL) AS pos_nz,
    if(json_type(doc, '/NO') LIKE '%INT', TRY_CAST(doc ->> '/NO' AS INT), NULL) AS pos_no,
    if(json_type(doc, '/PT') LIKE '%INT', TRY_CAST(doc ->> '/PT' AS INT), NULL) AS pos_pt,
    if(json_type(doc, '/ES') LIKE '%INT', TRY_CAST(doc ->> '/ES' AS INT), NULL) AS pos_es,
    if(json_type(doc, '/SE') LIKE '%INT', TRY_CAST(doc ->> '/SE' AS INT), NULL) AS pos_se,
    if(json_type(doc, '/CH') LIKE '%INT', TRY_CAST(doc ->> '/CH' AS INT), NULL) AS pos_ch
FROM (SELECT *, {{decoded_message}} FROM chart_messages)

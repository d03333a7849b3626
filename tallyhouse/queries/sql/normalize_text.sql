SELECT row_no,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(nombre, '\pL+|\PL+')], '') AS first_name,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(apellido, '\pL+|\PL+')], '') AS last_name,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(ciudad, '\pL+|\PL+')], '') AS city,
       upper(estado) AS status
FROM trimmed_customers

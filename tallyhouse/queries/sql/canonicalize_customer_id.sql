SELECT row_no, coalesce(r.customer_id, '') AS raw_value,
       if(t.customer_id SIMILAR TO '\d+',
          'C' || repeat('0', greatest(5 - length(ltrim(t.customer_id, '0')), 0)) || ltrim(t.customer_id, '0'),
          t.customer_id) AS customer_id
FROM call_tickets r JOIN trimmed_tickets t USING (row_no)

SELECT date, unnest(['ARS', 'UYU']) AS currency, unnest([ars_usd, uyu_usd]) AS rate_to_usd FROM forward_fill_fx

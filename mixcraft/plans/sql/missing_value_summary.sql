select 'order_no' as "column", count(*) filter (where order_no is null)::bigint as n_missing, 100.0 * count(*) filter (where order_no is null) / count(*) as missing_pct from order_lines
union all select 'invoice_no' as "column", count(*) filter (where invoice_no is null)::bigint as n_missing, 100.0 * count(*) filter (where invoice_no is null) / count(*) as missing_pct from order_lines
union all select 'ledger_date' as "column", count(*) filter (where ledger_date is null)::bigint as n_missing, 100.0 * count(*) filter (where ledger_date is null) / count(*) as missing_pct from order_lines
union all select 'sku' as "column", count(*) filter (where sku is null)::bigint as n_missing, 100.0 * count(*) filter (where sku is null) / count(*) as missing_pct from order_lines
union all select 'customername' as "column", count(*) filter (where customername is null)::bigint as n_missing, 100.0 * count(*) filter (where customername is null) / count(*) as missing_pct from order_lines
union all select 'quantity' as "column", count(*) filter (where quantity is null)::bigint as n_missing, 100.0 * count(*) filter (where quantity is null) / count(*) as missing_pct from order_lines
union all select 'unit_cost' as "column", count(*) filter (where unit_cost is null or coalesce(unit_cost::varchar = 'nan', false) or coalesce(unit_cost::varchar in ('inf', '-inf'), false))::bigint as n_missing, 100.0 * count(*) filter (where unit_cost is null or coalesce(unit_cost::varchar = 'nan', false) or coalesce(unit_cost::varchar in ('inf', '-inf'), false)) / count(*) as missing_pct from order_lines
union all select 'selling_cost' as "column", count(*) filter (where selling_cost is null or coalesce(selling_cost::varchar = 'nan', false) or coalesce(selling_cost::varchar in ('inf', '-inf'), false))::bigint as n_missing, 100.0 * count(*) filter (where selling_cost is null or coalesce(selling_cost::varchar = 'nan', false) or coalesce(selling_cost::varchar in ('inf', '-inf'), false)) / count(*) as missing_pct from order_lines
union all select 'unit_price' as "column", count(*) filter (where unit_price is null or coalesce(unit_price::varchar = 'nan', false) or coalesce(unit_price::varchar in ('inf', '-inf'), false))::bigint as n_missing, 100.0 * count(*) filter (where unit_price is null or coalesce(unit_price::varchar = 'nan', false) or coalesce(unit_price::varchar in ('inf', '-inf'), false)) / count(*) as missing_pct from order_lines
union all select 'selling_price' as "column", count(*) filter (where selling_price is null or coalesce(selling_price::varchar = 'nan', false) or coalesce(selling_price::varchar in ('inf', '-inf'), false))::bigint as n_missing, 100.0 * count(*) filter (where selling_price is null or coalesce(selling_price::varchar = 'nan', false) or coalesce(selling_price::varchar in ('inf', '-inf'), false)) / count(*) as missing_pct from order_lines
union all select 'exported_at' as "column", count(*) filter (where exported_at is null)::bigint as n_missing, 100.0 * count(*) filter (where exported_at is null) / count(*) as missing_pct from order_lines

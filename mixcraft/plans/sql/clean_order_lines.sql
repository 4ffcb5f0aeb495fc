with clean_orders as (
  select order_no, invoice_no, strptime(ledger_date, '%d/%m/%Y')::date as ledger_date,
    nullif(regexp_replace(regexp_replace(sku, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as sku, nullif(regexp_replace(regexp_replace(customername, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as customername, quantity,
    case when coalesce(unit_cost::varchar = 'nan', false) or coalesce(unit_cost::varchar in ('inf', '-inf'), false) then null else unit_cost end as unit_cost, case when coalesce(selling_cost::varchar = 'nan', false) or coalesce(selling_cost::varchar in ('inf', '-inf'), false) then null else selling_cost end as selling_cost,
    case when coalesce(unit_price::varchar = 'nan', false) or coalesce(unit_price::varchar in ('inf', '-inf'), false) then null else unit_price end as unit_price, case when coalesce(selling_price::varchar = 'nan', false) or coalesce(selling_price::varchar in ('inf', '-inf'), false) then null else selling_price end as selling_price, exported_at
  from order_lines
  where (regexp_full_match(ledger_date, '\d{2}/\d{2}/\d{4}') and try_strptime(ledger_date, '%d/%m/%Y') is not null) and quantity is not null
)
select * from clean_orders

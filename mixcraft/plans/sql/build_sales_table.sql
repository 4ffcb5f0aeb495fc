with clean_products as (
  select sku, inventory_id, manufacturer, brand, model_family, ext_model_family, line, technology, platforms, functional_status, condition, ext_grade, color, memory_size, business_unit, source_channel, gp
  from (
    select nullif(regexp_replace(regexp_replace(sku, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as sku, nullif(regexp_replace(regexp_replace(inventory_id, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as inventory_id, nullif(regexp_replace(regexp_replace(manufacturer, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as manufacturer, nullif(regexp_replace(regexp_replace(brand, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as brand, nullif(regexp_replace(regexp_replace(model_family, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as model_family, nullif(regexp_replace(regexp_replace(ext_model_family, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as ext_model_family, nullif(regexp_replace(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as line, nullif(regexp_replace(regexp_replace(technology, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as technology, nullif(regexp_replace(regexp_replace(platforms, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as platforms, nullif(regexp_replace(regexp_replace(functional_status, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as functional_status, nullif(regexp_replace(regexp_replace(condition, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as condition, nullif(regexp_replace(regexp_replace(ext_grade, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as ext_grade, nullif(regexp_replace(regexp_replace(business_unit, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as business_unit, nullif(regexp_replace(regexp_replace(source_channel, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as source_channel, nullif(regexp_replace(regexp_replace(gp, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as gp,
      coalesce(nullif(regexp_replace(regexp_replace(color, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ''), nullif(regexp_replace(regexp_replace(ext_color, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '')) as color,
      coalesce(nullif(regexp_replace(regexp_replace(memory_size, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ''), nullif(regexp_replace(regexp_replace(ext_memory_size, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '')) as memory_size,
      rn
    from (select *, row_number() over () as rn from product_master)
  )
  qualify row_number() over (partition by sku order by rn) = 1
),
clean_orders as (
  select order_no, invoice_no, strptime(ledger_date, '%d/%m/%Y')::date as ledger_date,
    nullif(regexp_replace(regexp_replace(sku, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as sku, nullif(regexp_replace(regexp_replace(customername, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') as customername, quantity,
    case when coalesce(unit_cost::varchar = 'nan', false) or coalesce(unit_cost::varchar in ('inf', '-inf'), false) then null else unit_cost end as unit_cost, case when coalesce(selling_cost::varchar = 'nan', false) or coalesce(selling_cost::varchar in ('inf', '-inf'), false) then null else selling_cost end as selling_cost,
    case when coalesce(unit_price::varchar = 'nan', false) or coalesce(unit_price::varchar in ('inf', '-inf'), false) then null else unit_price end as unit_price, case when coalesce(selling_price::varchar = 'nan', false) or coalesce(selling_price::varchar in ('inf', '-inf'), false) then null else selling_price end as selling_price, exported_at
  from order_lines
  where (regexp_full_match(ledger_date, '\d{2}/\d{2}/\d{4}') and try_strptime(ledger_date, '%d/%m/%Y') is not null) and quantity is not null
),
sales as (
  select o.*, p.inventory_id, p.manufacturer, p.brand, p.model_family, p.ext_model_family, p.line, p.technology, p.platforms, p.functional_status, p.condition, p.ext_grade, p.color, p.memory_size, p.business_unit, p.source_channel, p.gp
  from clean_orders o join clean_products p on o.sku = p.sku
)
select * from sales

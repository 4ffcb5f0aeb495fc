with l as (select "column", value from (select * from (select * from product_master) unpivot include nulls (value for "column" in (sku, inventory_id, manufacturer, brand, model_family, ext_model_family, line, technology, platforms, functional_status, condition, ext_grade, color, ext_color, memory_size, ext_memory_size, business_unit, source_channel, gp)))),
c as (select "column", value, count(*) as n from l group by 1, 2),
r as (select *, sum(n) over (partition by "column") as total,
        row_number() over (partition by "column" order by n desc, value asc nulls first) as rk from c)
select "column", value, n::bigint as n, n / total as share, rk::integer as rank from r where rk <= 10

with l as (select "column", value from (select * from (select * from product_master) unpivot include nulls (value for "column" in (sku, inventory_id, manufacturer, brand, model_family, ext_model_family, line, technology, platforms, functional_status, condition, ext_grade, color, ext_color, memory_size, ext_memory_size, business_unit, source_channel, gp)))),
d as (select distinct "column", value from l where value is not null),
r as (select "column", value, row_number() over (partition by "column" order by value) as rk from d),
a as (select "column", count(*)::bigint as n_distinct, list(value order by value) filter (where rk <= 5) as samples from r group by 1),
names as (select * from (values ('sku', 0), ('inventory_id', 1), ('manufacturer', 2), ('brand', 3), ('model_family', 4), ('ext_model_family', 5), ('line', 6), ('technology', 7), ('platforms', 8), ('functional_status', 9), ('condition', 10), ('ext_grade', 11), ('color', 12), ('ext_color', 13), ('memory_size', 14), ('ext_memory_size', 15), ('business_unit', 16), ('source_channel', 17), ('gp', 18)) t("column", pos))
select names."column", 'string' as data_type, coalesce(a.n_distinct, 0)::bigint as n_distinct,
  coalesce(a.samples, []::varchar[]) as samples
from names left join a using ("column")

with a as (select distinct regexp_replace(sku, '^\s+|\s+$', '', 'g') as k from order_lines where sku is not null),
b as (select distinct regexp_replace(sku, '^\s+|\s+$', '', 'g') as k from product_master where sku is not null),
s as (
  select (select count(*) from (select k from a except select k from b))::bigint as left_only,
    (select count(*) from (select k from b except select k from a))::bigint as right_only,
    (select count(*) from (select k from a intersect select k from b))::bigint as "both"
)
select left_only, right_only, "both", true as key_types_match,
  (select count(*) > 0 from order_lines where sku is null) as left_key_nulls,
  (select count(*) > 0 from product_master where sku is null) as right_key_nulls,
  left_only > 0 as warn_left_only, right_only > 0 as warn_right_only
from s

with a as (select distinct regexp_replace(sku, '^\s+|\s+$', '', 'g') as k from order_lines where sku is not null),
b as (select distinct regexp_replace(sku, '^\s+|\s+$', '', 'g') as k from product_master where sku is not null)
select (select count(*) from (select k from a except select k from b))::bigint as a_minus_b,
  (select count(*) from (select k from b except select k from a))::bigint as b_minus_a,
  (select count(*) from (select k from a union select k from b))::bigint as union_size,
  (select count(*) from (select k from a intersect select k from b))::bigint as intersection_size

with d as (select l.doc_id, l.quality, x.n_chars, x.lang, x.source from labels l join documents x using (doc_id)),
e as (select list_sort(list_distinct(quantile_cont(n_chars, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) as q from d),
b as (select doc_id, quality, case when n_chars is not null then greatest(1, len(list_filter(q[1:len(q) - 1], lambda x: x < n_chars))) end as bin from d, e),
t as (select count(*) filter (where quality = 0) as t0, count(*) filter (where quality = 1) as t1 from d),
w as (select bin, case when count(*) filter (where quality = 0) > 0 and count(*) filter (where quality = 1) > 0
        then ln((count(*) filter (where quality = 0) / any_value(t0)) / (count(*) filter (where quality = 1) / any_value(t1))) end as woe
      from b, t group by bin)
select b.doc_id, b.bin::integer as bin, w.woe from b left join w on b.bin = w.bin

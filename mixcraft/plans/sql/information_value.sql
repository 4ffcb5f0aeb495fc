with d as (select l.doc_id, l.quality, x.n_chars, x.lang, x.source from labels l join documents x using (doc_id)),
t as (select count(*) filter (where quality = 0) as t0, count(*) filter (where quality = 1) as t1 from d),
c as (
  select 'lang' as feature, lang as level, count(*) filter (where quality = 0) as n0, count(*) filter (where quality = 1) as n1 from d group by 2
  union all
  select 'source', source, count(*) filter (where quality = 0), count(*) filter (where quality = 1) from d group by 2
),
w as (
  select feature, level, n0::bigint as n0, n1::bigint as n1,
    case when n0 > 0 and n1 > 0 then ln((n0 / t0) / (n1 / t1)) end as woe, n0 / t0 as p0, n1 / t1 as p1
  from c, t
),
v as (select feature, level, n0, n1, woe, coalesce((p0 - p1) * woe, 0) as iv_part from w)
select feature, level, n0, n1, woe, iv_part, sum(iv_part) over (partition by feature) as iv from v

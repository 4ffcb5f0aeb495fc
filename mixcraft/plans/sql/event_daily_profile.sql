select event_type, ts::date as day, count(*)::bigint as n_events, count(distinct user_id)::bigint as n_users,
  sum(value) as total_value, avg(value) as mean_value
from events group by 1, 2

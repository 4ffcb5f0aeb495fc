select tract_id, median_income,
  (case when median_income > 0 and median_income <= 1.5 then 1
        when median_income > 1.5 and median_income <= 3 then 2
        when median_income > 3 and median_income <= 4.5 then 3
        when median_income > 4.5 and median_income <= 6 then 4
        when median_income > 6 then 5 end)::integer as income_cat
from housing_tracts

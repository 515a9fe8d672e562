with lines as (
  select cast(transaction_id as varchar) as tid,
    case when stock_code is null then 'Unknown'
         else stock_code || ' ' || coalesce(product_name, 'Unknown') end as item
  from invoice_lines)
select cast(row_number() over (order by count(*) desc, item) as integer) as rank, item, count(*) as n_lines
from lines group by item order by count(*) desc, item limit 10

with lines as (
  select cast(transaction_id as varchar) as tid,
    case when stock_code is null then 'Unknown'
         else stock_code || ' ' || coalesce(product_name, 'Unknown') end as item
  from invoice_lines)
select count(*) as n_rows, count(distinct tid) as n_transactions, count(distinct item) as n_products,
       cast(null as bigint) as n_categories
from lines

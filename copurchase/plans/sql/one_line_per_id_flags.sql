select 'invoice_lines' as table_name, count(*) = count(distinct transaction_id) as singleton from invoice_lines
union all
select 'scan_log', count(*) = count(distinct transaction_id) from scan_log

-- Distinct leads.
select count(distinct lead_id) as leads_count from leads

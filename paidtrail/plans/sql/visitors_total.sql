-- Distinct visitors over all visits.
select count(distinct visitor_id) as visitor_count from visits

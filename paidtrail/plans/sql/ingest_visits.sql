-- Visits with exact repeated rows collapsed.
select distinct visitor_id, visit_date, landing_page, source, medium, campaign, content from visits

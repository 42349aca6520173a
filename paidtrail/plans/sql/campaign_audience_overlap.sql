-- Audiences joined with each other on the visitor.
WITH audience AS (
    SELECT DISTINCT visitor_id, source, medium, campaign, row(source, medium, campaign) AS c FROM visits
    WHERE medium <> 'organic' AND source IS NOT NULL AND campaign IS NOT NULL),
sizes AS (SELECT c, count(*) AS n FROM audience GROUP BY ALL),
shared AS (SELECT a.c AS a, b.c AS b, count(*) AS n FROM audience a JOIN audience b USING (visitor_id) WHERE a.c < b.c GROUP BY ALL)
SELECT a[1] AS source_a, a[2] AS medium_a, a[3] AS campaign_a, b[1] AS source_b, b[2] AS medium_b, b[3] AS campaign_b,
       x.n AS visitors_a, y.n AS visitors_b, s.n AS shared_visitors, s.n / least(x.n, y.n) AS overlap
FROM shared s JOIN sizes x ON x.c = a JOIN sizes y ON y.c = b

-- Per category: shows, priced and free shows, average prices, lower median of highest price.
{star}
, per_show AS (SELECT DISTINCT f.ShowId, d.StoryType, f.MinTicketPrice_GBP AS mn, f.MaxTicketPrice_GBP AS mx
               FROM fact f JOIN story_dim d ON d.StoryKey = f.StoryKey),
ranked AS (SELECT StoryType, mx, row_number() OVER (PARTITION BY StoryType ORDER BY mx) AS rn,
                  count(*) OVER (PARTITION BY StoryType) AS n FROM per_show WHERE mx IS NOT NULL),
med AS (SELECT StoryType, min(mx) AS MedianMaxPrice FROM ranked WHERE rn * 2 >= n GROUP BY 1)
SELECT p.StoryType, CAST(count(*) AS BIGINT) AS Shows, CAST(count(mn) AS BIGINT) AS PricedShows,
       CAST(count(*) FILTER (WHERE mn = 0) AS BIGINT) AS FreeShows,
       CAST(avg(mn) AS DOUBLE) AS AvgMinPrice, CAST(avg(mx) AS DOUBLE) AS AvgMaxPrice,
       any_value(med.MedianMaxPrice) AS MedianMaxPrice
FROM per_show p LEFT JOIN med ON med.StoryType IS NOT DISTINCT FROM p.StoryType GROUP BY p.StoryType

-- Stories staged by more than one show.
{star}
SELECT d.StoryName, d.StoryAuthor, d.StoryType, CAST(count(DISTINCT f.ShowId) AS BIGINT) AS Shows,
       CAST(count(*) AS BIGINT) AS Performances, min(f.AcademicYearNum) AS FirstYear, max(f.AcademicYearNum) AS LastYear
FROM fact f JOIN story_dim d ON d.StoryKey = f.StoryKey
GROUP BY 1, 2, 3 HAVING count(DISTINCT f.ShowId) >= 2

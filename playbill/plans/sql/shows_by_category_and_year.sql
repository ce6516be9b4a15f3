-- Shows and performances per cleaned category and academic year.
{star}
SELECT CAST(f.AcademicYearNum AS VARCHAR) || '/' || lpad(CAST((f.AcademicYearNum + 1) % 100 AS VARCHAR), 2, '0') AS AcademicYear, d.StoryType,
       CAST(count(DISTINCT f.ShowId) AS BIGINT) AS Shows, CAST(count(*) AS BIGINT) AS Performances
FROM fact f JOIN story_dim d ON d.StoryKey = f.StoryKey GROUP BY 1, 2

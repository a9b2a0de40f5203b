-- uses: yellow_editions
WITH steps AS (
    SELECT file_month, issue_no AS successor,
        lag(issue_no, 1, 1) OVER (PARTITION BY file_month ORDER BY issue_no) AS issue_no
    FROM (SELECT DISTINCT file_month, issue_no FROM yellow_reissues)
),
predecessors AS (
    SELECT edition.* REPLACE (successor AS issue_no)
    FROM yellow_editions edition JOIN steps USING (file_month, issue_no)
),
changes AS (
    SELECT file_month, issue_no, 'unchanged' AS change FROM (FROM yellow_reissues INTERSECT ALL FROM predecessors)
    UNION ALL SELECT file_month, issue_no, 'added' FROM (FROM yellow_reissues EXCEPT ALL FROM predecessors)
    UNION ALL SELECT file_month, issue_no, 'removed' FROM (FROM predecessors EXCEPT ALL FROM yellow_reissues)
)
SELECT
    file_month, issue_no,
    count(*) FILTER (change = 'unchanged') AS rows_unchanged,
    count(*) FILTER (change = 'added') AS rows_added,
    count(*) FILTER (change = 'removed') AS rows_removed
FROM changes
GROUP BY ALL

WITH milestones AS (
    SELECT milestone__id AS milestone_id, repo_id, milestone__title AS title, milestone__due_on AS due_on
    FROM issues
    QUALIFY row_number() OVER (PARTITION BY milestone__id ORDER BY updated_at DESC, id DESC) = 1
),
counted AS (
    SELECT milestones.*, count(*) AS n_issues, count(*) FILTER (state = 'closed') AS n_closed,
           count(*) FILTER (state = 'closed' AND closed_at > due_on) AS n_closed_late
    FROM milestones JOIN issues ON milestone__id = milestone_id
    GROUP BY ALL
)
SELECT *, coalesce(due_on < TIMESTAMP '2024-07-01' AND n_closed < n_issues, false) AS is_overdue FROM counted

-- needs: actions, tasks, cohorts
SELECT task_id, session_id FROM cohorts

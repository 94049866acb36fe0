-- needs: actions, hops
SELECT session_id, action_id, from_page, to_page FROM hops

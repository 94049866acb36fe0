-- needs: actions, sessions
SELECT s.session_id, s.user_id, u.age, u.professional, u.city, u.sex
FROM sessions s JOIN user_profiles u ON s.user_id = u.user_id

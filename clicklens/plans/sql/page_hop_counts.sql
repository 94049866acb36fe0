-- needs: actions, hops
SELECT from_page, to_page, count(*) AS hop_count FROM hops GROUP BY ALL

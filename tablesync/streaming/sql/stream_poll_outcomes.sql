-- uses: verdicts
SELECT execution_id, outcome, polls, decided_at FROM verdicts

"""Column expressions shared by the jobs: labels, time, text stages, lexicons, model math."""

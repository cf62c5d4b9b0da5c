"""Result tables and reports with atomic writes."""

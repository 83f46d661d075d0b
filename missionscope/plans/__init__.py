"""Jobs and reports: the clean model, its reports, chart tables and audits."""

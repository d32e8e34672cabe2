"""Load pipelines, reports and audits over the e-wallet tables."""

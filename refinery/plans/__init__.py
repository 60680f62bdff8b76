"""Jobs over the title catalogue: silver, gold, audits, deliveries and runs."""

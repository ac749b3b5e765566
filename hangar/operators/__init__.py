"""DataFrame operators: pricing views, measures, audits and the star schema."""

"""DataFrame-to-DataFrame operators: packages, repositories, licenses,
advisories, rules and verdicts."""

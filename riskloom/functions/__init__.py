"""Column-expression helpers shared by the jobs: text, URLs, times, CVSS."""

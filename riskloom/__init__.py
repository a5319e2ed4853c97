"""riskloom: package risk scoring over whole ecosystems, as Spark jobs.

Landed registry documents, advisory responses, clone outcomes, commit logs
and repository files go in; per-package notes and four verdicts (maturity,
health, legal, security) come out. Every operator takes and returns
DataFrames and leaves planning to Catalyst.
"""

__version__ = "0.1.0"

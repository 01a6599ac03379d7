"""Schema-agnostic DataFrame operators, configured by the brewery jobs in ``taplake.plans``."""

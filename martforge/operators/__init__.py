"""Distributed building blocks shared by the jobs: numbering, running totals, upserts,
constraint checks, hierarchy walks and sketches."""

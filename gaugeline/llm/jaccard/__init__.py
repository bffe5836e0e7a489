"""Exact Jaccard self-join on word shingles that uses relations between sets to skip redundant work.

The two skipping techniques are from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join" (2017). ``join`` distributes the work across the cluster, and ``tile`` implements the per-task join.
"""

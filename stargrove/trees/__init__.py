"""Decision trees and random forests over sparse term counts.

``learners`` is the entry to training and ``scoring`` the entry to prediction; ``store`` keeps
models as tables. ``training`` and ``mllib`` are the two learners. ``blocks`` and ``histograms`` are
the NumPy steps that run inside tasks.
"""

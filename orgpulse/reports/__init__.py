"""Reports for data, customer success and product teams.

Each comes as a transformation of DataFrames, and as a function of a session and a source folder
that applies it to the models of a ``Workspace``.
"""

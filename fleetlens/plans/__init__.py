"""Action plans: generated statements for a person to review.

Plans are tables of ``(target, seq, action, statement)``-style rows.  Nothing
here executes a statement against a server.
"""

"""Ready-made questions, each a function of a session and a folder of extracts.

Most return a lazy plan over the extracts. Those that stand for a job run it for real in a fresh
warehouse in the session's scratch space, and return what it stored.
"""

"""DataFrame -> DataFrame building blocks.

Operators take DataFrames with the conformed column names (``user_id``,
``item_id``, ``rating``, ``ts``, ``title``, ``genres``, ``split`` ...) plus
keyword parameters, and return lazy DataFrames. They never create sessions
or change session settings. The few that must look at data before planning
(exact cutoffs, model fits) say so in their docstrings.
"""

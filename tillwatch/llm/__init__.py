"""Text corpus preparation for LLM training. The rest of the library does not import this package.

Operators that evaluate rows return their input with additional columns. An added column replaces
any input column of the same name; all other columns pass through, regardless of their names.
"""

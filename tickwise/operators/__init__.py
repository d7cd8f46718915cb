"""``DataFrame -> DataFrame`` operators.  None of them reads or writes files and
all of them work on batch input; those built only from stateless expressions
and aggregations also work on streaming input."""

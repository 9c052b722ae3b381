"""Jobs over the landed tables.

Every public function here takes ``(spark, root)`` -- a session and the folder
holding the landed tables -- plus optional parameters, and returns a lazy
DataFrame.  Nothing is collected to the driver, apart from the one-row
landed day span a warehouse refresh reads when it is given no range.
"""

"""Business reports. Each takes Silver DataFrames and returns a DataFrame.

Unless a report states otherwise, revenue is quantity times the price paid, all order statuses are
included, amounts are summed without currency conversion, and days and months are in UTC.
"""

-- The waiting times to compare.
SELECT unnest([5, 15, 30, 60, 180, 720, 1440]) AS minutes

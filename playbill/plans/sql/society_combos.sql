-- Keyed society combinations unpacked into positioned elements.
{star}
SELECT * FROM combos

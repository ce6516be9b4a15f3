-- Each distinct stored society list with its textually cleaned form.
SELECT DISTINCT socs_list AS SocsListRaw, replace(replace(socs_list, ',null', ''), '[null]', '[]') AS SocietyComboValueRaw
FROM show_listings WHERE socs_list IS NOT NULL

-- Credits of published shows, repeats kept.
SELECT sid AS ShowId, pid AS ParticipantId, type AS ParticipantType, role AS ParticipantRoleRaw,
       "order" AS RoleDisplayOrder
FROM show_credits WHERE sid IN (SELECT id FROM show_listings WHERE authorised = 1)
